"""DataFrame -> DataFrame operators over the installment tape."""
