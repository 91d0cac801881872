"""progmon: Spark-native monitoring of a school programme delivered through weekly sessions.

Raw session reports (one row per submitted facilitator form) are cleaned into a typed fact
table, and every dashboard indicator -- coverage, attendance, follow-up lists, trends, the
delivery funnel, curriculum rollout, inclusion, leadership presence, ranked regional
scorecards and school segments -- is a DataFrame-to-DataFrame function over that table.
"""

from progmon.operators.scope import Scope

__all__ = ["Scope"]
