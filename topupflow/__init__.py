"""Batch and streaming analytics for a mobile top-up ("recharge") platform, on PySpark."""
