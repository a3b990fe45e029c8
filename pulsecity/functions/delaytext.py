"""Human-readable elapsed time in Portuguese, as a Spark expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unit names (singular, plural) in the order they are written.
UNITS = (("dia", "dias", 86400, None), ("hora", "horas", 3600, 24),
         ("minuto", "minutos", 60, 60), ("segundo", "segundos", 1, 60))


def delay_text(seconds: Column) -> Column:
    """'1 hora, 1 minuto e 1 segundo' for 3661; '0 segundos' for 0; NULL when negative.

    Zero parts are left out; one part stands alone, several are joined with ', '
    and the last with ' e '.
    """
    parts = []
    for one, many, size, mod in UNITS:
        n = F.floor(seconds / size).cast("long")
        if mod is not None:
            n = n % mod
        parts.append(F.when(n > 0, F.concat(n.cast("string"), F.lit(" "),
                                             F.when(n == 1, F.lit(one)).otherwise(F.lit(many)))))
    present = F.filter(F.array(*parts), lambda p: p.isNotNull())
    k = F.size(present)
    joined = F.concat(F.array_join(F.slice(present, 1, F.greatest(k - 1, F.lit(0))), ", "), F.lit(" e "), present[F.greatest(k - 1, F.lit(0))])
    text = (F.when(k == 0, F.lit("0 segundos"))
            .when(k == 1, present[0])
            .otherwise(joined))
    return F.when(seconds >= 0, text)
