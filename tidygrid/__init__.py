"""tidygrid: Spark jobs that turn an archive of daily grid-operator spreadsheet
reports into tidy tables, and audit the archive itself.

Layout:
    sources/    reading tables, workbook bytes, the plant registry; CSV sinks
    functions/  column expressions (dates from names and cells, name rules, URLs)
    operators/  DataFrame -> DataFrame building blocks (grid slicing, labels, links)
    plans/      end-to-end jobs built from the operators
    streaming/  the same jobs maintained incrementally with Structured Streaming
"""

__version__ = "0.1.0"
