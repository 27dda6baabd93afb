"""Statistical and machine learning models built on the visits and the store."""
