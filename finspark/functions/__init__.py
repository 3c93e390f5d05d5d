"""Column expressions: dates, periods, labels, payment terms and money rules.

Every function returns a native ``Column`` so it runs inside whole-stage codegen.
"""
