from stackmine.cli import main

main()
