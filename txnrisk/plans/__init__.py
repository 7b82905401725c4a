"""Query plans over a folder of landed tables.

Each public function takes ``(spark, root)``, reads the tables it needs
from ``root`` and returns a DataFrame; nothing is collected. The plans
compose the operators of :mod:`txnrisk.operators` the way the production
jobs run them.
"""
