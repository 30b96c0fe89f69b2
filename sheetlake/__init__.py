"""sheetlake: turn folders of finance and registry spreadsheets into tables with Spark.

The package lands the sheets of finance workbooks (contracts, suppliers, budget,
planned spend, purchase orders, payments) and registry workbooks as datasets,
audits what landed, and reconciles the finance sheets against each other.

Layout:

* ``sources``   - reading the decoded workbook tables and selecting sheet rows.
* ``functions`` - column expressions that parse and render spreadsheet cells.
* ``operators`` - reusable DataFrame operators (naming, inference, guards, sinks...).
* ``plans``     - end-to-end jobs and reports built from the operators.
* ``streaming`` - Structured Streaming jobs over workbooks as they land.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
