"""Column expressions for the standard normal distribution, which Spark does not provide."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, least, log, signum, sqrt, when

from tabmill.functions.scalar import polynomial

# Numerator and denominator coefficients of the quantile function, constant term first, from
# Wichura (1988), Algorithm AS 241, for the central, near-tail and far-tail regions.
_CENTRAL_COEFFS = (
    (
        3.3871328727963666080e0,
        1.3314166789178437745e2,
        1.9715909503065514427e3,
        1.3731693765509461125e4,
        4.5921953931549871457e4,
        6.7265770927008700853e4,
        3.3430575583588128105e4,
        2.5090809287301226727e3,
    ),
    (
        1.0,
        4.2313330701600911252e1,
        6.8718700749205790830e2,
        5.3941960214247511077e3,
        2.1213794301586595867e4,
        3.9307895800092710610e4,
        2.8729085735721942674e4,
        5.2264952788528545610e3,
    ),
)
_NEAR_TAIL_COEFFS = (
    (
        1.42343711074968357734e0,
        4.63033784615654529590e0,
        5.76949722146069140550e0,
        3.64784832476320460504e0,
        1.27045825245236838258e0,
        2.41780725177450611770e-1,
        2.27238449892691845833e-2,
        7.74545014278341407640e-4,
    ),
    (
        1.0,
        2.05319162663775882187e0,
        1.67638483018380384940e0,
        6.89767334985100004550e-1,
        1.48103976427480074590e-1,
        1.51986665636164571966e-2,
        5.47593808499534494600e-4,
        1.05075007164441684324e-9,
    ),
)
_FAR_TAIL_COEFFS = (
    (
        6.65790464350110377720e0,
        5.46378491116411436990e0,
        1.78482653991729133580e0,
        2.96560571828504891230e-1,
        2.65321895265761230930e-2,
        1.24266094738807843860e-3,
        2.71155556874348757815e-5,
        2.01033439929228813265e-7,
    ),
    (
        1.0,
        5.99832206555887937690e-1,
        1.36929880922735805310e-1,
        1.48753612908506148525e-2,
        7.86869131145613259100e-4,
        1.84631831751005468180e-5,
        1.42151175831644588870e-7,
        2.04426310338993978564e-15,
    ),
)

# Coefficients of the upper tail divided by exp(-z^2 / 2), from Hart et al. (1968).
_TAIL_RATIO_COEFFS = (
    (
        220.206867912376,
        221.213596169931,
        112.079291497871,
        33.912866078383,
        6.37396220353165,
        0.700383064443688,
        3.52624965998911e-2,
    ),
    (
        440.413735824752,
        793.826512519948,
        637.333633378831,
        296.564248779674,
        86.7807322029461,
        16.064177579207,
        1.75566716318264,
        8.83883476483184e-2,
    ),
)
_TAIL_UNDERFLOW = math.sqrt(2 * 750)


def _evaluate_rational(
    x: Column, coefficients: tuple[tuple[float, ...], tuple[float, ...]]
) -> Column:
    numerator, denominator = coefficients
    return polynomial(x, numerator) / polynomial(x, denominator)


def normal_quantile(p: Column) -> Column:
    """Return the standard normal quantile (inverse CDF) for ``p`` in (0, 1)."""
    offset = p - 0.5
    r = sqrt(-log(least(p, 1 - p)))
    tail_value = when(r <= 5, _evaluate_rational(r - 1.6, _NEAR_TAIL_COEFFS)).otherwise(
        _evaluate_rational(r - 5, _FAR_TAIL_COEFFS)
    )
    central_value = offset * _evaluate_rational(
        0.180625 - offset * offset, _CENTRAL_COEFFS
    )
    return when(F.abs(offset) <= 0.425, central_value).otherwise(
        signum(offset) * tail_value
    )


def normal_upper_tail(z: Column) -> Column:
    """Return the standard normal survival function, ``P(Z > z)``."""
    abs_z = F.abs(z)
    tail_prob = when(abs_z > _TAIL_UNDERFLOW, 0.0).otherwise(
        exp(-abs_z * abs_z / 2) * _evaluate_rational(abs_z, _TAIL_RATIO_COEFFS)
    )
    return when(z >= 0, tail_prob).otherwise(1 - tail_prob)
