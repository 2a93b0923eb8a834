"""Named supply jobs. Each takes ``(spark, root, **parameters)``, where
``root`` is the folder holding the tables, and returns a DataFrame."""
