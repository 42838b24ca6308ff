"""Daily ARMA forecasts and the blended plant forecast."""

import numpy as np

from fleetframe.operators.arima import forecast_arma


def test_arma_recovers_a_planted_process():
    rng = np.random.default_rng(3)
    n, phi, theta = 3000, 0.6, 0.3
    e = rng.normal(0, 1, n + 1)
    y = np.zeros(n)
    for t in range(1, n):
        y[t] = phi * y[t - 1] + e[t] + theta * e[t - 1]
    y += 10.0
    fc = forecast_arma(y[:-50], (1, 0, 1), 50)
    # far ahead the forecast returns to the mean; one step ahead it follows the last value
    assert abs(fc[-1] - 10.0) < 0.3
    assert np.sign(fc[0] - 10.0) == np.sign(y[-51] - 10.0) or abs(y[-51] - 10.0) < 0.2
