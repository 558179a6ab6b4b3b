"""relnorm: dependency checks and normal-form decomposition of large tables on Spark.

Given a DataFrame, its key and its declared functional, multivalued and join
dependencies, relnorm tests the dependencies against the rows, reports the
highest normal form the table meets, splits it into smaller relations from
first through fifth normal form, confirms that they join back without loss
and writes them as typed tables. All work is built-in DataFrame operations.
"""

from relnorm.model import FD, JD, MVD, Decomposition, NormalForm, Relation

__all__ = ["FD", "MVD", "JD", "Relation", "Decomposition", "NormalForm"]
