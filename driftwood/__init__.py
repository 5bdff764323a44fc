"""driftwood: Spark-native batch analytics for text, ratings and market data.

Subpackages:
    functions  Column expressions (text cleaning, market formulas, hashing).
    sources    Readers with explicit schemas and writers for tables and models.
    operators  DataFrame-to-DataFrame operators and ML stages.
    models     Model fitting, tuning and scoring jobs.
    plans      End-to-end jobs, one per published result table.
    streaming  Structured Streaming jobs over arriving files.
"""

__version__ = "0.1.0"
