"""tablegraph: turn messy open-data tables into a knowledge graph and answer
analytical questions from it, as Spark DataFrame jobs.

Layout:
  functions/  column expressions (NA tokens, casts, dates, places, IRIs, N-Triples, CSV lines, HTML)
  sources/    readers for landed inputs (sale rows, sheets, pages, zip archives, graph lines)
  operators/  DataFrame-to-DataFrame building blocks (triple emission, keys, star patterns, current state)
  plans/      named jobs: each takes (spark, data_dir) and returns a DataFrame
  streaming/  Structured Streaming jobs over the same inputs
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions of this package that run inside Spark tasks (Arrow UDFs,
# mapInPandas) are shipped by value, so executors need not have it installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
