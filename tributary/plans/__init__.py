"""Jobs over the input tables. Each job is a function ``(spark, root, ...) -> DataFrame``
where ``root`` is the folder holding the tables; writers for each job's outputs sit
beside it."""
