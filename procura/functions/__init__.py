"""Column-level building blocks: text, dates, arithmetic, lookups, ranking."""
