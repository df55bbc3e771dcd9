"""faceoff: Spark jobs for head-to-head sports results, team statistics and betting odds.

`faceoff.jobs` holds one runnable job per query; the operators in
`faceoff.operators` are the same logic as functions of DataFrames.
"""

__version__ = "0.1.0"
