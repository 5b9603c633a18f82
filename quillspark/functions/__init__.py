"""Column helpers and statistical special functions."""

from quillspark.functions.columns import month_label, month_index, safe_div, unit_hash
from quillspark.functions.stats import chi2_sf, normal_two_sided_p, t_two_sided_p

__all__ = ["month_label", "month_index", "safe_div", "unit_hash", "chi2_sf", "normal_two_sided_p",
           "t_two_sided_p"]
