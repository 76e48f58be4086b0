"""Name normalization for matching across differences in Unicode form, case and whitespace."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf, translate
from pyspark.sql.types import StringType

from boothplan.functions import ColumnOrName
from boothplan.functions.text import UNICODE_WHITE_SPACE


def normalize_name(name: ColumnOrName) -> Column:
    """Normalize a name to lowercase Unicode NFKC and remove all whitespace.

    Spark has no built-in Unicode normalization, so that step uses a pandas UDF. Apply this to distinct names.
    """

    @pandas_udf(StringType())
    def to_nfkc_lowercase(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFKC").str.lower()

    return translate(to_nfkc_lowercase(name), UNICODE_WHITE_SPACE, "")
