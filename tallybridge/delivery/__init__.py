"""Send requests from the executors and record a receipt for each."""
