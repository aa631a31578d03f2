"""DataFrame -> DataFrame transformations: cleaning, aging, reports, summaries, roster."""
