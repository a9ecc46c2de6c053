"""laudex: free-text medical reports turned into validated, queryable Spark tables.

Modules:

* :mod:`laudex.sources` - readers for the report table, the model-call log, runs and CSV exports;
* :mod:`laudex.functions` - column expressions: JSON spans and typed variant reads, text rules;
* :mod:`laudex.operators` - per-call and per-report operators: envelope, fields, validation,
  extraction through a caller-supplied model client, rule-based normalisation;
* :mod:`laudex.plans` - the results-table plan, analytics, runs and reprocessing;
* :mod:`laudex.streaming` - structuring CSV export files as they arrive.
"""
