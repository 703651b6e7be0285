"""Jobs: each takes a session and the folder holding the source tables and returns a DataFrame.

Jobs compose the operators into one lazy plan; those whose purpose includes
writing tables write them under the session's shared folder
(``spark.checkpoint.dir``) and return what they wrote.
"""
