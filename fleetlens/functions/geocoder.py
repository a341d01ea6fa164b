"""Parsing of reverse geocoder JSON responses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.functions.text import parse_json_as

# The result type that geocoders use for a state or province.
STATE_RESULT_TYPE = "administrative_area_level_1"

_RESULTS_SCHEMA = "array<struct<types:array<string>, address_components:array<struct<long_name:string>>>>"


def parse_geocoder_results(response: Column | str) -> Column:
    """Parse a response's results, or return null if it is null, malformed or not a JSON array."""
    return parse_json_as(response, _RESULTS_SCHEMA)


def extract_admin_areas(results: Column | str) -> Column:
    """Extract an ordered array of (result_no, state) from the output of `parse_geocoder_results`.

    A result counts as a state if it has at least two types, the first is `STATE_RESULT_TYPE`, and
    its first address component has a non-null `long_name`.
    """

    def extract_state(result: Column, index: Column) -> Column:
        types = result["types"]
        is_state = (F.array_size(types) > 1) & (F.get(types, 0) == STATE_RESULT_TYPE)
        name = F.get(result["address_components"], 0)["long_name"]
        return F.struct(index.alias("result_no"), F.when(is_state, name).alias("state"))

    return F.filter(
        F.transform(results, extract_state), lambda area: area["state"].isNotNull()
    )
