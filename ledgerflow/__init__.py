"""Working-capital analytics over the accounting books of many businesses at once.

Every job is a DataFrame transformation keyed by ``client_id``: nothing loops over clients,
and the reporting clock is always an argument.
"""

from ledgerflow.params import RunParams

__all__ = ["RunParams"]
