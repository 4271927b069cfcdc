"""Card-fraud features, models, evaluation and scoring as Spark jobs."""

__version__ = "0.1.0"
