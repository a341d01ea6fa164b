"""Rate-limited reverse geocoding client that runs on the executors."""

import json
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from http.client import HTTPException
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import DataFrame

RESPONSE_SCHEMA = "lat double, lng double, response string, error string"

_CALL_ERRORS = (OSError, HTTPException, ValueError)


@dataclass(frozen=True)
class Geocoder:
    """A geocoding client with a rate limit and retry policy.

    `ask` takes a latitude and a longitude and returns the results as a JSON array, or raises an
    `OSError` or `ValueError`. Requests run in `callers` parallel tasks, at a combined rate of at
    most `calls_per_second`. Failed requests are retried with exponential backoff.
    """

    ask: Callable[[float, float], str]
    calls_per_second: float = 50.0
    callers: int = 16
    attempts: int = 3
    first_pause: float = 1.0

    def answer(self, coordinates: DataFrame) -> DataFrame:
        """Return the `response` for each `lat` and `lng`, or the `error` type if all attempts fail.

        Every evaluation of the result calls the service again, so materialize it before use.
        """

        def geocode_partition(
            batches: Iterator[pd.DataFrame],
        ) -> Iterator[pd.DataFrame]:
            rate_limiter = _throttle(self.callers / self.calls_per_second)
            for batch in batches:
                results = [
                    self._call(lat, lng, rate_limiter)
                    for lat, lng in batch.to_numpy().tolist()
                ]
                yield batch.join(
                    pd.DataFrame(results, batch.index, ["response", "error"])
                )

        repartitioned_df = coordinates.select("lat", "lng").repartition(
            self.callers, "lat", "lng"
        )
        return repartitioned_df.mapInPandas(geocode_partition, RESPONSE_SCHEMA)

    def _call(
        self, lat: float, lng: float, rate_limiter: Iterator[None]
    ) -> tuple[str | None, str | None]:
        last_error = None
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.first_pause * 2 ** (attempt - 1))
            next(rate_limiter)
            try:
                return self.ask(lat, lng), None
            except _CALL_ERRORS as error:
                # Omit the message because it may include a URL containing an API key.
                last_error = (
                    f"{type(error).__name__} {getattr(error, 'code', '')}".strip()
                )
        return None, last_error


class ServiceRefusal(OSError):
    """Raised when the service responds with an error status, such as quota exceeded."""

    def __init__(self, code: str) -> None:
        super().__init__(code)
        self.code = code


def make_http_client(
    url_template: str, timeout: float = 10.0
) -> Callable[[float, float], str]:
    """Build a `Geocoder.ask` function from a URL template with `{lat}` and `{lng}` placeholders.

    The service may return a bare results array or an object with `status` and `results`.
    """

    def reverse_geocode(lat: float, lng: float) -> str:
        with urlopen(
            url_template.format(lat=f"{lat:.7f}", lng=f"{lng:.7f}"), timeout=timeout
        ) as response:
            body = json.load(response)
        if isinstance(body, dict):
            if body.get("status") not in ("OK", "ZERO_RESULTS"):
                raise ServiceRefusal(str(body.get("status")))
            body = body.get("results", [])
        return json.dumps(body)

    return reverse_geocode


def _throttle(min_interval: float) -> Iterator[None]:
    """Yield at most once every `min_interval` seconds."""
    while True:
        next_allowed_at = time.monotonic() + min_interval
        yield
        if (remaining := next_allowed_at - time.monotonic()) > 0:
            time.sleep(remaining)
