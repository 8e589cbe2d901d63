"""48-hour load forecasts for every building, from an additive model with a weather regressor.

The model follows Taylor and Letham, "Forecasting at Scale" (2018): energy per reading is a piecewise
linear trend, plus yearly, weekly and daily seasonality, plus a linear term in the daily temperature.
"""
