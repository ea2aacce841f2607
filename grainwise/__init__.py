"""grainwise: governed business metrics over star schemas, on Spark.

A measure is declared once, without a grain, and evaluated from the source
rows at whatever grain a query asks for, so totals, ratios and distinct counts
are right at every level. Everything runs as ordinary Spark DataFrame plans.

Subpackages:

* ``sources``   - reading, conforming, writing and publishing tables
* ``functions`` - column expressions: calendars, masks, stand-in rules, text
* ``operators`` - the metric model, report queries, period metrics, audits
* ``plans``     - the retail, support and claims jobs built from the above
* ``streaming`` - incrementally maintained monthly claims totals
"""

from grainwise.operators.measures import Measure, measure_avg, measure_composed, measure_count
from grainwise.operators.measures import measure_distinct, measure_filtered_count
from grainwise.operators.measures import measure_filtered_distinct, measure_filtered_sum
from grainwise.operators.measures import measure_ratio, measure_sum
from grainwise.operators.model import Dimension, Join, MetricModel

__all__ = [
    "Dimension",
    "Join",
    "Measure",
    "MetricModel",
    "measure_avg",
    "measure_composed",
    "measure_count",
    "measure_distinct",
    "measure_filtered_count",
    "measure_filtered_distinct",
    "measure_filtered_sum",
    "measure_ratio",
    "measure_sum",
]
