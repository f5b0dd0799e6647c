"""CSV options for reports and exports that let any page title round-trip unchanged.

Quotes are doubled as in RFC 4180, backslashes are literal and whitespace is preserved. Null is
written as an empty field and the empty string as ``""``.
"""

import uuid

WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark also reads "" as null unless nullValue is overridden, so use a sentinel that matches no title.
READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "nullValue": uuid.uuid4().hex,
}
