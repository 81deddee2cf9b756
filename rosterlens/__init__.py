"""rosterlens: member-profile enrichment and search as Spark jobs.

Raw profile lines are validated and cleaned, merged into a member store,
enriched with skills, a persona and a confidence score from a chat model
(live or replayed from recorded replies), kept as versioned history with an
audit trail, and served through ranking, search, review and report queries.
Every step is a DataFrame plan, so Catalyst prunes, pushes down and picks the
join strategy, and the work spreads over however many executors are present.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
