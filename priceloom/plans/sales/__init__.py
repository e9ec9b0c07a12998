"""Revenue and price elasticity from the daily sales reports."""
