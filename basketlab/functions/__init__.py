"""Column-expression helpers shared by the operators."""

from basketlab.functions.numeric import half_up_ratio, half_up_mean, round_half_up
from basketlab.functions.ranking import top_k, DAY_NAMES, day_name

__all__ = ["half_up_ratio", "half_up_mean", "round_half_up", "top_k", "DAY_NAMES", "day_name"]
