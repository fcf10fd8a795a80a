"""Table operators: paging, cleaning, quality, loading, analytics, gap, briefing."""
