"""Synthetic CSV feed with one record for each code path in cleaning, modelling and reporting."""

HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)

FEED = [
    # An invoice spanning a month boundary, with a duplicate visible only after normalization and a description tie.
    "500001,10001,RED MUG,2,2011-01-31 23:59:00,2.50,1.0,France",
    " 500001,10001,RED MUG ,2,1/31/2011 23:59,2.5,1,France",
    "500001,10001,MUG RED,1,2011-02-01 00:00:00,2.50,1,France",
    # Sales that trigger warnings: a fee, an outlier quantity, a voucher, and a product with a non-standard stock code.
    "500002,POST,POSTAGE,1,2011-02-10 00:00:00,1500.00,,Curaçao",
    '500003,10002A,"7"" FRAME, OAK",20000,2011-02-11 00:00:00,0.01,1,Spain',
    "500004,gift_0001_10,VOUCHER,1,2011-02-12 00:00:00,10.00,2,France",
    "500004,KQ0003,PLASTERS,1,2011-02-12 00:00:00,0.125,2,France",
    # Cancellations: one in a month with no sales, one for a stock code with no sales.
    "C500005,10002A,FRAME,-20000,2011-03-01 00:00:00,0.01,1,Spain",
    "C500006,D,NA,-1,2011-02-15 00:00:00,3.00,2,France",
    # One record per rejection reason; each also fails all lower-priority rules.
    "A500007,10001,,-1,2011-02-15 00:00:00,0,,France",
    "A500008,10001,RED MUG,-1,2011-02-15 00:00:00,0,,France",
    "500009,10001,RED MUG,-1,2011-02-15 00:00:00,0,,France",
    "500010,10001,RED MUG,-1,2011-02-15 00:00:00,2.50,nan,France",
]


def write_feed(path, records):
    path.write_text("\r\n".join([HEADER, *records, ""]), encoding="utf-8", newline="")
    return str(path)
