"""tabkit: Spark-native profiling, cleaning, feature preparation and tree-ensemble
classification for tabular adverts.

Operators are plain functions from DataFrame to DataFrame that take column names
as arguments; ``tabkit.plans`` composes them into the used-car premium-brand
analysis.
"""

from tabkit.session import build_session, scratch_dir

__all__ = ["build_session", "scratch_dir"]
