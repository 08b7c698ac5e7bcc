"""The standard reports and their sections."""
