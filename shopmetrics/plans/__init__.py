"""Job plans: table loads, data-quality reports and marketing reports."""
