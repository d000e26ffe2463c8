"""Advertising analytics: order attribution, response rates and contact pressure."""
