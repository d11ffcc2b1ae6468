"""Retail batch refresh: cleaning rules, the silver build and gold marts."""

from .rules import CUSTOMERS, ORDERS, PAYMENTS, PRODUCTS, RULES, TableRule, apply_rule
from .silver import RetailSilver, run_timestamp, stamp

__all__ = ["CUSTOMERS", "ORDERS", "PAYMENTS", "PRODUCTS", "RULES", "RetailSilver",
           "TableRule", "apply_rule", "run_timestamp", "stamp"]
