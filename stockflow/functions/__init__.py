"""Column expressions shared by the operators."""

from stockflow.functions.buckets import utc_day, utc_hour
from stockflow.functions.counts import coerce_stock, whole_number
from stockflow.functions.skus import valid_sku, blank_sku, fold_sku
from stockflow.functions.text import fixed_width

__all__ = ["coerce_stock", "whole_number", "valid_sku", "blank_sku", "fold_sku", "fixed_width", "utc_day", "utc_hour"]
