"""Statistical estimates: price indices, robust means, valuations, segments and forecasts."""
