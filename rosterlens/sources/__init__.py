"""Reading and writing: stored and landed tables, CSV profiles, store schemas, expected-result SQL."""
