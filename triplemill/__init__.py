"""Turn very large RDF knowledge-graph dumps into analysis-ready tables with Spark."""

__version__ = "0.1.0"
