"""Column builders: every function returns a Spark ``Column`` expression.

They run inside whole-stage code generation; none calls back into Python.
"""
