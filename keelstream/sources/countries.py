"""ISO 3166 country codes, used as the default when no lookup table is supplied."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def iso_country_codes(spark: SparkSession) -> DataFrame:
    """Return one (alpha3, alpha2) row for each country known to the JVM."""
    locale = spark._jvm.java.util.Locale
    alpha2 = list(locale.getISOCountries())
    alpha3 = [locale.forLanguageTag(f"und-{code}").getISO3Country() for code in alpha2]
    return spark.createDataFrame(pa.table({"alpha3": alpha3, "alpha2": alpha2}))
