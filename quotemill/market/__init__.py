"""Market analytics for dashboards: price bars, trends, risk, dividend yields, and sector and market views."""
