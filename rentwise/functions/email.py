"""Well-formedness rule for e-mail addresses.

The whole text must be ``local@domain`` with no blank anywhere:

* local part: 1 to 64 of ASCII letters, digits and ``. _ % + - '``, not starting
  or ending with a dot and with no two dots in a row;
* domain: two or more labels of ASCII letters, digits and hyphens joined by
  single dots, no label starting or ending with a hyphen, the last label at
  least two letters.

Letter case never matters.  A null address is valid (the column is optional).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOCAL_ATOM = r"[A-Za-z0-9_%+'-]+"
_LABEL = r"[A-Za-z0-9]([A-Za-z0-9-]*[A-Za-z0-9])?"
EMAIL_PATTERN = (
    rf"^(?=[^@]{{1,64}}@){_LOCAL_ATOM}(\.{_LOCAL_ATOM})*"
    rf"@({_LABEL}\.)+[A-Za-z]{{2,}}\z"
)


def email_is_valid(email) -> Column:
    c = F.col(email) if isinstance(email, str) else email
    return F.when(c.isNull(), F.lit(True)).otherwise(c.rlike(EMAIL_PATTERN))
