"""Availability-based planning: order promising, stock allocation, transfers and replenishment."""
