"""Load, analyse and forecast admission cut-offs with Spark.

An *offering* is a (college, program) pair. A *segment* is a (quota, seat type, gender) combination.
Each counselling round of a year publishes an opening and a closing rank for every offering and
segment. The closing rank is the *cut-off*; lower ranks are better.
"""
