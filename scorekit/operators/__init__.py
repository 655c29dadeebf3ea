"""Generic operators that take DataFrames and column names and contain no lending-specific logic.

Null and NaN are both treated as missing, and strings are compared exactly. The columns an operator
analyzes may have any name. Keys, labels and other passthrough columns must not collide with its
output or intermediate columns, such as ``slot`` and ``value``.
"""
