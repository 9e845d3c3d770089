"""Property listing analytics on Spark: data quality, cleaning, market metrics, pricing and segmentation."""

__version__ = "0.1.0"
