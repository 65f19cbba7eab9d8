"""Column-expression helpers that stay inside Spark's code generation."""

from ridgeline.functions.keyed import keyed_uniform
from ridgeline.functions.stats import corrected_kurtosis
from ridgeline.functions.text import normalized

__all__ = ["keyed_uniform", "corrected_kurtosis", "normalized"]
