"""Jobs over the input tables: each takes (spark, base_dir, **parameters) and returns a DataFrame.

Jobs that build a stored table write it below the session's shared folder
(``emporia.session.workspace``) and return the table as written; serving jobs
read a stored table when one exists and otherwise derive it from the inputs.
"""
