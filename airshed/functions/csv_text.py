"""CSV parsing expressions, for files whose column order is known only from their own header.

Enclosing quotes are stripped during the split to keep each column's expression short. Long expressions produce a
generated method too large for the JVM to JIT-compile, which makes parsing several times slower.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a comma followed by a quoted value (inner quotes are doubled) or by everything up to the next comma.
_FIELD = r',"?+((?<=")(?:[^"]++|"")*+|[^,]*+)[^,]*+'


def split_fields(line: Column) -> Column:
    """Split a line into fields and strip enclosing quotes. An unterminated quote extends to the end of the line."""
    unquoted = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)
    return F.when(line.contains('"'), unquoted).otherwise(F.split(line, ","))


def field_text(field: Column) -> Column:
    """Unescape doubled quotes in a field from ``split_fields``; null if it is empty, quoted or not."""
    return F.nullif(F.replace(field, F.lit('""'), F.lit('"')), F.lit(""))


def field_number(field: Column) -> Column:
    """Parse a field as a double; null if it isn't a decimal number."""
    # A plain cast also accepts NaN, Infinity and Java type suffixes. Appending "d" makes those fail to parse.
    return F.concat(F.rtrim(field), F.lit("d")).try_cast("double")
