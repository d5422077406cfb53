-- The columns of the 22 tables, written out apart from the Python declarations so that each checks
-- the other. A column is name:type, then any of * (key), ? (nullable), + (not negative),
-- >parent and =default.
SELECT table_name, place,
       regexp_extract(entry, '^(\w+)', 1) AS column_name,
       regexp_extract(entry, ':([a-z]+)', 1) AS kind,
       try_cast(regexp_extract(entry, ':[a-z]+(\d+)', 1) AS INT) AS size,
       coalesce(try_cast(regexp_extract(entry, ':dec\d+,(\d+)', 1) AS INT), 0) AS places,
       contains(entry, '*') AS is_key,
       NOT contains(entry, '?') AS required,
       contains(entry, '+') AS non_negative,
       nullif(regexp_extract(entry, '>(\w+)', 1), '') AS parent_table,
       replace(nullif(regexp_extract(entry, '=(.+)', 1), ''), 'today', '01/02/2026') AS default_text
FROM (
    SELECT table_name, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
    FROM (SELECT table_name, regexp_extract_all(listing, '\S+') AS entries FROM (VALUES
        ('companies', 'company_id:id* company_name:str100 contact_no:str20 company_address:str255
            company_revenue:dec12,2+=0.00'),
        ('buses', 'bus_id:id* bus_capacity:int3+ bus_plate:str20 bus_type:str50 bus_cc:int4+
            travelled_distance:dec10,2+=0.00 joined_date:ts company_id:id>companies'),
        ('trips', 'trip_id:id* trip_date_time:ts start_terminal:str100 end_terminal:str100
            distance:dec10,2 available_seats:int3+ trip_status:str20=Scheduled bus_id:id>buses'),
        ('tickets', 'ticket_id:id* seat_no:str10 price:dec7,2+ trip_id:id>trips'),
        ('booking_details', 'booking_id:id*>bookings ticket_id:id*>tickets passenger_name:str50
            passenger_ic:str20 status:str20=Booked extension_id:id?>ticket_extensions
            refund_id:id?>refunds'),
        ('bookings', 'booking_id:id* booking_date_time:ts=today member_id:id>members
            payment_id:id>payments'),
        ('payments', 'payment_id:id* payment_date_time:ts payment_amount:dec10,2+
            payment_method:str50'),
        ('ticket_extensions', 'extension_id:id* extend_from:ts extend_to:ts apply_date:ts=today
            extension_fees:dec5,2+=5.00'),
        ('refunds', 'refund_id:id* refund_date_time:ts=today refund_amount:dec10,2+
            refund_method:str50'),
        ('members', 'member_id:id* member_name:str50 member_dob:ts member_contact_no:str20
            member_ic:str20 member_email:str100 state:str50 city:str50
            registration_fees:dec5,2=10.00 joined_date:ts=today total_spending:dec10,2=0.00'),
        ('services', 'service_id:id* service_name:str100 duration:dec18,6 cost:dec10,2'),
        ('shops', 'shop_id:id* shop_name:str100 unit_no:str20 shop_contact_no:str20
            shop_type:str50'),
        ('staffs', 'staff_id:id* staff_type:str50 staff_name:str100 staff_dob:ts
            manager_id:id>staffs'),
        ('leave_types', 'leave_type_id:id* leave_type_name:str50 max_duration:dec18,6'),
        ('requests', 'request_id:id* request_status:str20=Pending request_date_time:ts=today
            request_type:str50 staff_id:id>staffs member_id:id>members'),
        ('rental_collections', 'rental_collection_id:id* shop_id:id*>shops staff_id:id*>staffs
            collection_status:str20 collection_amount:dec10,2+ payment_date:ts?=today
            issued_date:ts'),
        ('leave_applications', 'leave_application_id:id* to_date:ts from_date:ts total_days:int2
            leave_application_status:str20=Pending applied_date:ts=today review_date:ts?
            staff_id:id>staffs manager_id:id>staffs leave_type_id:id>leave_types'),
        ('leave_credits', 'leave_credit_year:int9* leave_type_id:id*>leave_types
            staff_id:id*>staffs total_credits:int2=14 used_credits:int2 remaining_credits:int2'),
        ('drivers', 'driver_id:id* driver_name:str100 driver_dob:ts company_id:id>companies'),
        ('driver_lists', 'trip_id:id*>trips driver_id:id*>drivers start_time:ts end_time:ts'),
        ('service_details', 'service_detail_id:id* service_date:ts bus_id:id>buses
            service_id:id>services'),
        ('staff_allocation', 'service_detail_id:id*>service_details staff_id:id*>staffs
            start_time:ts end_time:ts')
    ) AS listings (table_name, listing))
)
