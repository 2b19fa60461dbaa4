"""Jobs: each takes a session and the folder of raw tables, and returns a DataFrame.

Jobs that publish results write them below ``spark.checkpoint.dir`` (see
``basketlab.session.shared_dir``) or below a folder their caller names.
"""
