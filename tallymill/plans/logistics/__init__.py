"""Supply units and their personnel: loading, export, validation and the standard reports."""
