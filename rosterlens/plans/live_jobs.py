"""Live enrichment against a chat endpoint: (spark, tables_dir, **parameters).

Needs a reachable chat-completions endpoint, so it is not part of the
registered query set; the replayed jobs use recorded replies instead.
"""

from __future__ import annotations

from functools import partial

from rosterlens.operators import ingest as I
from rosterlens.operators import live as L
from rosterlens.operators import prompts as PR
from rosterlens.sources.tables import Tables


def llm_enrichment_live(spark, tables_dir, *, url: str, model: str, attempts_path: str, run_id: int,
                        prompt_version: str = "v1.0", api_key_env: str | None = None, concurrency: int = 4,
                        max_attempts: int = 3, retry_wait: float = 1.0, rate_limit_wait: float = 2.0,
                        pace: float = 0.0, timeout: float = 60.0):
    """Enrich every valid profile line through the endpoint; settled results per line."""
    t = Tables(spark, tables_dir)
    prompts = PR.render_prompts(I.accepted_profiles(t.profile_rows), t.prompt_versions, prompt_version)
    factory = partial(L.HttpChatBackend, url, model, api_key_env, timeout)
    return L.enrich_live(prompts, factory, run_id, attempts_path, concurrency=concurrency,
                         max_attempts=max_attempts, retry_wait=retry_wait, rate_limit_wait=rate_limit_wait,
                         pace=pace)
