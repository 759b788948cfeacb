-- order_details_non_usa_view
SELECT * FROM ({order_details_view}) WHERE CustomerCountry <> 'USA'
