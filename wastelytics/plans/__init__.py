"""Named end-to-end jobs.

Each job is a function ``job(spark, root, **params)``: it reads the domain tables under
``root`` and returns the result DataFrame (lazy; nothing is collected). Jobs with side
effects (files, tables) write them under a fresh folder inside the session's shared
folder (``spark.checkpoint.dir``) and say where in their docstring.
"""
