"""DataFrame transformations.

Operators are lazy unless their docstring says that they run a job. Those that do fetch only results of a fixed size,
such as one mean per feature.
"""
