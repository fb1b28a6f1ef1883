"""DataFrame-to-DataFrame operators of the fulfilment alert job."""
