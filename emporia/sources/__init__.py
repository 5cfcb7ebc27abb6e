"""Readers and writers: input tables, topics, the JDBC dimension and keyed stores."""
