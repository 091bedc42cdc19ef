"""DataFrame transformations that turn landed inputs into valuation rows."""
