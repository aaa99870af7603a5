"""Log analyses, implemented as DataFrame transformations.

A parameter named ``log`` is the enriched log, either computed on the fly or read from its table.
Unless an analysis states otherwise, records are not deduplicated and strings are compared exactly.
"""
