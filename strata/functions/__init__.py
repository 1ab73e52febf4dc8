"""Column expressions shared by the operators; all run inside the JVM."""

from strata.functions.numeric import round_ratio
from strata.functions.text import accent_case_key, group_key, name_order

__all__ = ["accent_case_key", "group_key", "name_order", "round_ratio"]
