"""Whole jobs over a folder of billing tables.

Every public function here takes ``(spark, tables_dir)`` and returns a
DataFrame; jobs that store output write under ``meterlens.workspace`` and
return what they stored, read back.
"""
