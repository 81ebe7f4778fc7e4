SELECT * FROM ${customer_dimension}
