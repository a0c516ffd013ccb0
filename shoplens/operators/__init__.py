"""Building blocks: DataFrame-to-DataFrame operators the marts are made of."""
